-- uses: polygon_rings
SELECT name, ring FROM polygon_rings WHERE layer_name = 'district'
