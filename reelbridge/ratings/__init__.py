"""Rating models: fitting, evaluation, storage and scoring."""
