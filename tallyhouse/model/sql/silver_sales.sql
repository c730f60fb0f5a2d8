SELECT * EXCLUDE (repaired)
FROM repair_measures
