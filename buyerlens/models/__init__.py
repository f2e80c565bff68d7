"""Customer models. Fitting runs on the executors; only model parameters reach the driver."""
