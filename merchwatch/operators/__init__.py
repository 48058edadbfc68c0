"""DataFrame -> DataFrame building blocks: deliveries, panel, windows, scoring,
reports, models, metrics, commentary."""
