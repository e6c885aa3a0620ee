"""DataFrame operators: preparation, metrics, models, selection and reports."""
