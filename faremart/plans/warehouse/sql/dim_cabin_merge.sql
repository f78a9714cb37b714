SELECT cabin_key AS stored_key, cabin_name FROM stored_cabins
UNION ALL
SELECT NULL, name FROM $cabin_spellings ANTI JOIN stored_cabins ON upper(cabin_name) = upper(name)
