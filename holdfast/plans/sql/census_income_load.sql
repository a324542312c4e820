SELECT * FROM census_figures
