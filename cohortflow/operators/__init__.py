"""DataFrame operators: cohort rules, hourly series, features, stages, evaluation and audits."""
