"""Models trained on stored news: group classification, topic clustering and volume forecasting."""
