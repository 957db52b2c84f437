-- The spellings of the sales regions, with each region's code.
SELECT unnest([code, name]) AS spelling, code
FROM (VALUES ('S', 'SUL'), ('N', 'NORTE'), ('NE', 'NORDESTE'), ('SE', 'SUDESTE'), ('CO', 'CENTRO-OESTE'))
    AS regions (code, name)
