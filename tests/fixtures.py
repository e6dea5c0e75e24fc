"""Small hand-made inputs for golden tests.

All rows are made up for the tests; expected values are worked out by
hand from the volume rules.
"""

from __future__ import annotations

import datetime as dt

HEADER = (
    "app,ts,event,project_id,source,ident,user_id,session_id,country,device_type,device_os,"
    "device_os_ver,device_browser,device_browser_ver,props,nums"
)

# Made-up marketplace events: odd cases on purpose (quoted commas, an offset
# time, a non-scalar amount, a NULL project, a missing time and amount).
GOLDEN_EVENT_LINES = [
    'shop,2024-04-15 02:15:07.167,buy,1,web,1,u1,s1,DE,desktop,linux,6,firefox,124,"{""currencySymbol"":""SFL"",""note"":""a,b""}","{""currencyValueDecimal"":""10.5""}"',
    'shop,2024-04-15 23:59:59.999,sell,1,,2,,,,,,,,,"{""currencySymbol"":""SFL""}","{""currencyValueDecimal"":""29.5""}"',
    'shop,2024-04-15 10:00:00,buy,1,,3,,,,,,,,,"{""currencySymbol"":""MATIC""}","{""currencyValueDecimal"":""3000000000000000000""}"',
    'shop,2024-04-15 11:00:00,buy,1,,4,,,,,,,,,"{""currencySymbol"":""USDC.E""}","{""currencyValueDecimal"":""5""}"',
    'shop,2024-04-15 12:00:00,buy,1,,5,,,,,,,,,"{""currencySymbol"":""USDCE""}","{""currencyValueDecimal"":""1""}"',
    'shop,2024-04-15 13:00:00,buy,1,,6,,,,,,,,,"{""currencySymbol"":""NORATE""}","{""currencyValueDecimal"":""7""}"',
    'shop,2024-04-15 14:00:00,buy,2,,7,,,,,,,,,"{""currencySymbol"":""matic""}","{""currencyValueDecimal"":""9""}"',
    'shop,2024-04-15 15:00:00,buy,2,,8,,,,,,,,,{},"{""currencyValueDecimal"":""4""}"',
    'shop,2024-04-15 16:00:00,buy,3,,9,,,,,,,,,"{""currencySymbol"":""MATIC""}","{""currencyValueDecimal"":""1234567890500000000""}"',
    'shop,2024-04-15T23:30:00-05:00,buy,1,,10,,,,,,,,,"{""currencySymbol"":""SFL""}","{""currencyValueDecimal"":""50""}"',
    'shop,2024-04-16 00:00:00,buy,1,,11,,,,,,,,,"{""currencySymbol"":""SFL""}","{""currencyValueDecimal"":{""x"":1}}"',
    'shop,2024-04-16 01:00:00,buy,1,,12,,,,,,,,,"{""currencySymbol"":""MATIC""}","{""currencyValueDecimal"":""1000000000000000000""}"',
    'shop,2024-04-16 02:00:00,buy,,,13,,,,,,,,,"{""currencySymbol"":""SFL""}","{""currencyValueDecimal"":-25}"',
    'shop,,buy,1,,14,,,,,,,,,"{""currencySymbol"":""SFL""}",',
]

# Made-up daily rates; UNUSED has a zero rate but matches no event.
GOLDEN_RATE_LINES = [
    '{"symbol":"SFL","rate":20,"date":"2024-04-15"}',
    '{"symbol":"MATIC","rate":1.5,"date":"2024-04-15"}',
    '{"symbol":"USDCE","rate":1,"date":"2024-04-15"}',
    '{"symbol":"SFL","rate":25,"date":"2024-04-16"}',
    '{"symbol":"UNUSED","rate":0,"date":"2024-04-16"}',
]

D15 = dt.date(2024, 4, 15)
D16 = dt.date(2024, 4, 16)

GOLDEN_RESULT = [
    (None, 1, 1, None),
    (D15, 1, 6, 10.0),
    (D15, 2, 2, None),
    (D15, 3, 1, 0.8230452606666667),
    (D16, None, 1, -1.0),
    (D16, 1, 3, 2.0),
]

# A made-up rates-service response for 2024-04-15, with an unknown field,
# an offset time, a quote from the evening before and an empty quote.
RESPONSE_BODY = """{"ignored": true, "rates": [
  {"time": "2024-04-15T00:00:00.0000000Z", "asset_id_quote": "SFL", "rate": 20, "ignored": 1},
  {"time": "2024-04-15T23:30:00-05:00", "asset_id_quote": "MATIC", "rate": 1.5},
  {"time": "2024-04-14T23:59:59Z", "asset_id_quote": "STALE", "rate": 1e-7},
  {}
]}"""

RESPONSE_RECORDS = [
    ("SFL", 20.0, D15),
    ("MATIC", 1.5, D15),
    ("STALE", 1e-7, dt.date(2024, 4, 14)),
    ("", 0.0, dt.date(1, 1, 1)),
]
