"""Models trained on the registry to impute missing values and compare counties."""
