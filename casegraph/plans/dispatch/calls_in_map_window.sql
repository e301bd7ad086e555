-- uses: located_calls
FROM located_calls WHERE longitude BETWEEN -118 AND -100 AND latitude BETWEEN 30 AND 45
