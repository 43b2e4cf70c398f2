-- Request spec of each active variable, ranked by id.
SELECT id, CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS position,
    dataitem_name || coalesce('_' || dataitem_frequency, '') || ':' || dataitem_unit AS spec
FROM data_parameters WHERE active = 'Yes'
