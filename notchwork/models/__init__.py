"""Rating models and text classifiers: training, search, scoring and evaluation."""
