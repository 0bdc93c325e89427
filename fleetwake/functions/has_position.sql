-- Whether latitude and longitude name a place on earth. Parquet statistics leave NaN out, so a
-- range test that is answered from them would let it through.
(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
 AND NOT isnan(latitude) AND NOT isnan(longitude))
