"""Match outcome prediction: the boosted outcome model, baseline models and player ratings."""
