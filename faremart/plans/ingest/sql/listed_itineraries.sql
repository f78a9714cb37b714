-- One row per best or other itinerary of a document.
SELECT fetch_id, search_id, arrival_city, flight_type,
    unnest(json_extract(content -> (flight_type || '_flights'), '$[*]')) AS offer
FROM $search_documents, (VALUES ('best'), ('other')) AS listings (flight_type)
