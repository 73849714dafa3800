-- Headers differing from the standard name list: missing names, extra names, reordering.
SELECT file_id, dataset,
       list_sort(list_distinct(list_filter(std, lambda x: NOT list_contains(names, x)))) AS missing,
       list_sort(list_distinct(list_filter(names, lambda x: NOT list_contains(std, x)))) AS extra,
       len(list_filter(std, lambda x: NOT list_contains(names, x))) = 0
         AND len(list_filter(names, lambda x: NOT list_contains(std, x))) = 0 AS reordered
FROM (
  SELECT file_id, dataset,
         CASE WHEN header IS NULL THEN []::VARCHAR[] ELSE string_split(header, ',') END AS names,
         CASE dataset
           WHEN 'street' THEN ['Crime ID','Month','Reported by','Falls within','Longitude','Latitude','Location','LSOA code','LSOA name','Crime type','Last outcome category','Context']
           WHEN 'outcomes' THEN ['Crime ID','Month','Reported by','Falls within','Longitude','Latitude','Location','LSOA code','LSOA name','Outcome type']
           ELSE ['Type','Date','Part of a policing operation','Policing operation','Latitude','Longitude','Gender','Age range','Self-defined ethnicity','Officer-defined ethnicity','Legislation','Object of search','Outcome','Outcome linked to object of search','Removal of more than just outer clothing']
         END AS std
  FROM members
) WHERE names IS DISTINCT FROM std
