"""DataFrame operators: versions, pricing, models, incremental maintenance, checks, ranking, analyses and sketches."""
