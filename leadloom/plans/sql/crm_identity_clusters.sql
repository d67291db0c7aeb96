SELECT * FROM identity_clusters
