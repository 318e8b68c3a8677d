"""Full loads of the movies and ratings tables."""
