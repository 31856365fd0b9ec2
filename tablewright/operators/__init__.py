"""DataFrame operators: profiling, quantiles, cleaning, association, outliers,
calendar periods and ordered running totals."""
