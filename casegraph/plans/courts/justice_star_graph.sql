-- uses: clean_justice
-- then: member_facts
WITH r AS (FROM clean_justice)
SELECT 'suspects' AS set_name, [SubjectIdentification] AS ends, FirstName, LastName, Sex,
       us_date(BirthDate) AS BirthDate
FROM r
UNION ALL BY NAME
SELECT 'incidents' AS set_name, [IncidentID] AS ends, us_date(IncidentDate) AS IncidentDate, IncidentStreet FROM r
UNION ALL BY NAME SELECT 'charges' AS set_name, [ChargeID] AS ends, OffenseLocalText, ChargeLevel FROM r
UNION ALL BY NAME
SELECT 'arrests' AS set_name, [ArrestNumber] AS ends, us_date(ArrestDate) AS ArrestDate, ArrestCategory,
       ArrestingOfficerBadgeID, TranspOfficerBadgeID
FROM r
UNION ALL BY NAME SELECT 'bookings' AS set_name, [BookingID] AS ends, AgeAtBooking, ReleaseOfficerBadgeID FROM r
UNION ALL BY NAME
SELECT 'cases' AS set_name, [CaseID] AS ends, ConvictionResults, truncated(SentenceTermDays) AS SentenceTermDays FROM r
UNION ALL BY NAME
SELECT 'officers' AS set_name, [unnest([ArrestingOfficerBadgeID, TranspOfficerBadgeID, ReleaseOfficerBadgeID])] AS ends,
       unnest([ArrOfficerLastName, TranspOfficerLastName, RelOfficerLastName]) AS surname
FROM r
UNION ALL BY NAME
SELECT unnest(['arrested_in', 'charged_with', 'in_incident', 'in_booking', 'in_case', 'arrested_by', 'transported_by',
               'released_by']) AS set_name,
       [SubjectIdentification, unnest([ArrestNumber, ChargeID, IncidentID, BookingID, CaseID, ArrestingOfficerBadgeID,
                                       TranspOfficerBadgeID, ReleaseOfficerBadgeID])] AS ends
FROM r
