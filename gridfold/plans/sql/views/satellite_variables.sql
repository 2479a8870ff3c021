SELECT unnest(['afg', 'afgnpp', 'bgr', 'et_m16', 'evi', 'gpp', 'ltr', 'ndvi', 'pet_m16', 'pfg', 'pfgnpp',
               'shr', 'shrnpp', 'tre', 'trenpp']) AS variable
