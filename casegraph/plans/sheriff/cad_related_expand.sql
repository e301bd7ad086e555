-- uses: raw_cad
SELECT record_id, generate_subscripts(pieces, 1)::INTEGER AS piece_no, XREF AS xref, EventNumber AS event_number,
       trimmed(unnest(pieces)) AS related_xref, LocationAddress AS address, LocationAptNo AS apt,
       PlaceName AS place_name, HowReceived AS how_received, FinalCallType AS call_type
FROM (SELECT *, string_split(RelatedXREFs, ',') AS pieces FROM raw_cad)
