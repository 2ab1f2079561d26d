"""Jobs that run actions: the layer builds and the runnable reports."""
