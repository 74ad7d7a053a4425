"""Text encoders and models trained on reviews."""
