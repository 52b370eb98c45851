"""Jobs: silver cleaning, gold measures and scores, serving and profiling."""
