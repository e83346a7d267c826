"""Customer lifetime value, segmentation and next-purchase prediction."""
