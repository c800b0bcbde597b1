"""Models trained on listening data: recommendations, scores, segments, forecasts and embeddings."""
