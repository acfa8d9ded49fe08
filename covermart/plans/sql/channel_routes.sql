-- The sales channel codes of each margin route, for policies without a location.
SELECT route, unnest(channels) AS channel
FROM (VALUES
    ('banca_other_banks', [
        '03', '10', '14', '16', '17', '18', '19', '22', '23', '24', '25', '29',
        '30', '31', '32', '33', '39', '41', '44', '47', '49', '51', '52', '53'
    ]),
    ('other_channel_affinity', ['48']),
    ('agency', ['01', '02', '08', '50', '*']),
    ('dmtm', ['05', '06', '07', '34', '36']),
    ('mi', ['09'])
) AS listed(route, channels)
