"""Models that predict, score and explain yield loss. Training is distributed and reproducible."""
