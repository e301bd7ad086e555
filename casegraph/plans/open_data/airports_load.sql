-- uses: clean_airports
SELECT
    "Airport ID" AS airport_id,
    last_filled(" Name") AS name,
    last_filled(" City") AS city,
    last_filled(" Country") AS country,
    last_filled(" IATA") AS iata,
    last_filled(" ICAO") AS icao,
    last_filled(decimal_of(" Latitude")) AS latitude,
    last_filled(decimal_of(" Longitude")) AS longitude,
    last_filled(whole(" Altitude")) AS altitude
FROM clean_airports WHERE "Airport ID" IS NOT NULL GROUP BY 1
