"""Work lists: the days, years and files that a run should process."""
