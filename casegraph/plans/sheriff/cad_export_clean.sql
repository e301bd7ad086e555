-- uses: raw_cad
WITH r AS (
    SELECT *, string_split(RelatedXREFs, ',') AS pieces, nullif(strpos(LocationAddress, '['), 0) AS bracket FROM raw_cad
)
SELECT
    record_id,
    generate_subscripts(pieces, 1)::INTEGER AS piece_no,
    trimmed(XREF) AS xref,
    trimmed(EventNumber) AS event_number,
    trimmed(unnest(pieces)) AS related_xref,
    trimmed(split_part(LocationAddress, '[', 1)) AS address,
    trimmed(LocationAptNo) AS apt,
    trimmed(CASE WHEN bracket IS NULL THEN PlaceName WHEN PlaceName = '' THEN LocationAddress[bracket + 1:]
                 ELSE LocationAddress[bracket + 1:] || ', ' || PlaceName END) AS place_name,
    trimmed(HowReceived) AS how_received,
    trimmed(FinalCallType) AS call_type
FROM r
