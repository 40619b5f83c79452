SELECT ordinal,
       CASE WHEN list_contains(json_keys(record), 'Directed by') THEN CASE json_type(record, '$."Directed by"') WHEN 'VARCHAR' THEN json_extract_string(record, '$."Directed by"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(record, '$."Directed by"') AS VARCHAR) END WHEN list_contains(json_keys(record), 'Director') THEN CASE json_type(record, '$."Director"') WHEN 'VARCHAR' THEN json_extract_string(record, '$."Director"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(record, '$."Director"') AS VARCHAR) END END AS director,
       CASE WHEN list_contains(json_keys(record), 'Written by') THEN CASE json_type(record, '$."Written by"') WHEN 'VARCHAR' THEN json_extract_string(record, '$."Written by"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(record, '$."Written by"') AS VARCHAR) END WHEN list_contains(json_keys(record), 'Story by') THEN CASE json_type(record, '$."Story by"') WHEN 'VARCHAR' THEN json_extract_string(record, '$."Story by"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(record, '$."Story by"') AS VARCHAR) END WHEN list_contains(json_keys(record), 'Screenplay by') THEN CASE json_type(record, '$."Screenplay by"') WHEN 'VARCHAR' THEN json_extract_string(record, '$."Screenplay by"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(record, '$."Screenplay by"') AS VARCHAR) END WHEN list_contains(json_keys(record), 'Screen story by') THEN CASE json_type(record, '$."Screen story by"') WHEN 'VARCHAR' THEN json_extract_string(record, '$."Screen story by"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(record, '$."Screen story by"') AS VARCHAR) END WHEN list_contains(json_keys(record), 'Adaptation by') THEN CASE json_type(record, '$."Adaptation by"') WHEN 'VARCHAR' THEN json_extract_string(record, '$."Adaptation by"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(record, '$."Adaptation by"') AS VARCHAR) END WHEN list_contains(json_keys(record), 'Writer(s)') THEN CASE json_type(record, '$."Writer(s)"') WHEN 'VARCHAR' THEN json_extract_string(record, '$."Writer(s)"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(record, '$."Writer(s)"') AS VARCHAR) END END AS writers,
       CASE WHEN list_contains(json_keys(record), 'Producer') THEN CASE json_type(record, '$."Producer"') WHEN 'VARCHAR' THEN json_extract_string(record, '$."Producer"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(record, '$."Producer"') AS VARCHAR) END WHEN list_contains(json_keys(record), 'Produced by') THEN CASE json_type(record, '$."Produced by"') WHEN 'VARCHAR' THEN json_extract_string(record, '$."Produced by"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(record, '$."Produced by"') AS VARCHAR) END WHEN list_contains(json_keys(record), 'Producer(s)') THEN CASE json_type(record, '$."Producer(s)"') WHEN 'VARCHAR' THEN json_extract_string(record, '$."Producer(s)"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(record, '$."Producer(s)"') AS VARCHAR) END END AS producers,
       CASE WHEN list_contains(json_keys(record), 'Theme music composer') THEN CASE json_type(record, '$."Theme music composer"') WHEN 'VARCHAR' THEN json_extract_string(record, '$."Theme music composer"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(record, '$."Theme music composer"') AS VARCHAR) END WHEN list_contains(json_keys(record), 'Music by') THEN CASE json_type(record, '$."Music by"') WHEN 'VARCHAR' THEN json_extract_string(record, '$."Music by"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(record, '$."Music by"') AS VARCHAR) END WHEN list_contains(json_keys(record), 'Composer(s)') THEN CASE json_type(record, '$."Composer(s)"') WHEN 'VARCHAR' THEN json_extract_string(record, '$."Composer(s)"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(record, '$."Composer(s)"') AS VARCHAR) END END AS composers,
       CASE WHEN list_contains(json_keys(record), 'Edited by') THEN CASE json_type(record, '$."Edited by"') WHEN 'VARCHAR' THEN json_extract_string(record, '$."Edited by"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(record, '$."Edited by"') AS VARCHAR) END WHEN list_contains(json_keys(record), 'Editor(s)') THEN CASE json_type(record, '$."Editor(s)"') WHEN 'VARCHAR' THEN json_extract_string(record, '$."Editor(s)"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(record, '$."Editor(s)"') AS VARCHAR) END END AS editors,
       CASE WHEN list_contains(json_keys(record), 'Distributed by') THEN CASE json_type(record, '$."Distributed by"') WHEN 'VARCHAR' THEN json_extract_string(record, '$."Distributed by"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(record, '$."Distributed by"') AS VARCHAR) END WHEN list_contains(json_keys(record), 'Distributor') THEN CASE json_type(record, '$."Distributor"') WHEN 'VARCHAR' THEN json_extract_string(record, '$."Distributor"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(record, '$."Distributor"') AS VARCHAR) END END AS distributor,
       CASE WHEN list_contains(json_keys(record), 'Country of origin') THEN CASE json_type(record, '$."Country of origin"') WHEN 'VARCHAR' THEN json_extract_string(record, '$."Country of origin"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(record, '$."Country of origin"') AS VARCHAR) END WHEN list_contains(json_keys(record), 'Country') THEN CASE json_type(record, '$."Country"') WHEN 'VARCHAR' THEN json_extract_string(record, '$."Country"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(record, '$."Country"') AS VARCHAR) END END AS country,
       CASE WHEN list_contains(json_keys(record), 'Length') THEN CASE json_type(record, '$."Length"') WHEN 'VARCHAR' THEN json_extract_string(record, '$."Length"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(record, '$."Length"') AS VARCHAR) END WHEN list_contains(json_keys(record), 'Running time') THEN CASE json_type(record, '$."Running time"') WHEN 'VARCHAR' THEN json_extract_string(record, '$."Running time"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(record, '$."Running time"') AS VARCHAR) END END AS running_time_text,
       CASE WHEN list_contains(json_keys(record), 'Released') THEN CASE json_type(record, '$."Released"') WHEN 'VARCHAR' THEN json_extract_string(record, '$."Released"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(record, '$."Released"') AS VARCHAR) END WHEN list_contains(json_keys(record), 'Release Date') THEN CASE json_type(record, '$."Release Date"') WHEN 'VARCHAR' THEN json_extract_string(record, '$."Release Date"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(record, '$."Release Date"') AS VARCHAR) END WHEN list_contains(json_keys(record), 'Original release') THEN CASE json_type(record, '$."Original release"') WHEN 'VARCHAR' THEN json_extract_string(record, '$."Original release"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(record, '$."Original release"') AS VARCHAR) END WHEN list_contains(json_keys(record), 'Release date') THEN CASE json_type(record, '$."Release date"') WHEN 'VARCHAR' THEN json_extract_string(record, '$."Release date"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(record, '$."Release date"') AS VARCHAR) END END AS release_date_text,
       CASE WHEN list_contains(json_keys(record), 'Productioncompany ') THEN CASE json_type(record, '$."Productioncompany "') WHEN 'VARCHAR' THEN json_extract_string(record, '$."Productioncompany "') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(record, '$."Productioncompany "') AS VARCHAR) END WHEN list_contains(json_keys(record), 'Productioncompanies ') THEN CASE json_type(record, '$."Productioncompanies "') WHEN 'VARCHAR' THEN json_extract_string(record, '$."Productioncompanies "') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(record, '$."Productioncompanies "') AS VARCHAR) END WHEN list_contains(json_keys(record), 'Production company(s)') THEN CASE json_type(record, '$."Production company(s)"') WHEN 'VARCHAR' THEN json_extract_string(record, '$."Production company(s)"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(record, '$."Production company(s)"') AS VARCHAR) END END AS production_company
FROM wiki_film_records
