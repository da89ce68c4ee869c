"""Star rating operators: the rating matrix, user similarity, two recommenders and their evaluation."""
