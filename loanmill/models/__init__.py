"""Silver and Gold models, each defined as a DataFrame transformation."""
