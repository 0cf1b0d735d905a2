SELECT * FROM eod_bars WHERE symbol IN ('BZLQ', 'KLQV', 'NUXQ', 'ORVZ', 'QWENZ', 'TQMB', 'VRNQ')
