"""Analytics on the bipartite graph of people and the posts they reacted to."""
