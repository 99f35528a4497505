"""DataFrame operators: cleaning, series helpers, performance, risk, rotation, quality."""
