"""Price models: features, preprocessing, model selection, training and scoring."""
