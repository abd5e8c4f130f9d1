"""Cost models: seeded splits, feature scaling, regressors and their evaluation."""
