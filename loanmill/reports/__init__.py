"""The dashboard's slicers and panels."""
