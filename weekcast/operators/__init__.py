"""DataFrame-to-DataFrame operators: cleaning, weekly series, features,
holidays, warehouse allocation, splits and profiling."""
