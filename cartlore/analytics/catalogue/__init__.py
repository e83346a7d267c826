"""Category hierarchy and sales rollups by subtree."""
