-- uses: polygon_centroids
SELECT polygon_name AS region, lat, lon FROM polygon_centroids WHERE layer_name = 'region'
