"""Models trained on the graph and on human annotations."""
