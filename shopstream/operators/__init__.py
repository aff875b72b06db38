"""DataFrame operators: summaries, ratings, the ALS recommender and stored-list serving."""
