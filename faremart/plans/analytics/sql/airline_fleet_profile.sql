SELECT airline, airplane_type, count(*) AS legs, avg(flight_duration) AS avg_minutes,
    count(*) FILTER (often_delayed) / count(*) AS delayed_share,
    avg(CASE
        WHEN legroom SIMILAR TO '[0-9]+ cm' THEN legroom[:-4]::DOUBLE
        WHEN legroom SIMILAR TO '[0-9]+ in' THEN legroom[:-4]::DOUBLE * 2.54
    END) AS avg_legroom_cm
FROM $distinct_legs
GROUP BY ALL
