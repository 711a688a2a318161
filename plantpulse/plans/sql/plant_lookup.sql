-- Each reading with the abbreviation and code of its plant.
SELECT r.ts, r.plant, r.tag, p.plant_abbr, p.plant_code
FROM readings r
LEFT JOIN plants p ON lower(rtrim(r.plant)) = lower(rtrim(p.plant))
