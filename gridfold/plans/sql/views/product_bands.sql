SELECT product, unnest(bands) AS variable
FROM (VALUES ('mod16', ['ET', 'PET']),
             ('mod17', ['Gpp']),
             ('mod13', ['NDVI', 'EVI']),
             ('myd13', ['NDVI', 'EVI']),
             ('cover', ['AFG', 'BGR', 'LTR', 'PFG', 'SHR', 'TRE']),
             ('npp', ['afgNPP', 'pfgNPP', 'shrNPP', 'treNPP'])) AS products(product, bands)
