SELECT cy.lsoa_code, cy.month, cy.crimes AS cy_crimes, ly.crimes AS ly_crimes, cy.crimes - ly.crimes AS crime_change,
       CASE WHEN ly.crimes IS NULL OR ly.crimes = 0 THEN NULL ELSE
         sign((cy.crimes - ly.crimes) * ly.crimes) *
         ((2 * abs(cy.crimes - ly.crimes) * 10000 + abs(ly.crimes)) // (2 * abs(ly.crimes))) / 10000.0 END AS crime_change_pct,
       cy.longitude, cy.latitude
FROM crimes_by_area_month cy
LEFT JOIN crimes_by_area_month ly ON ly.lsoa_code = cy.lsoa_code AND ly.month = cy.month - INTERVAL 12 MONTH
WHERE cy.lsoa_code IS NOT NULL
  AND year(cy.month) = (SELECT max(year(month)) FROM crimes_by_area_month)
