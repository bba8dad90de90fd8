"""Declared schemas of the library snapshot tables.

The first column of every table is its id. Timestamps are UTC instants, money is
decimal(18,2), ids are bigint.
"""

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_B = T.BooleanType()
_TS = T.TimestampType()
MONEY = T.DecimalType(18, 2)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


FINE_THRESHOLD = T.StructType([
    T.StructField("grp", _L, True),
    T.StructField("penalty", _I, True),
    T.StructField("threshold", MONEY, True),
])

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "org_unit": _schema(("id", _L), ("parent_ou", _L), ("ou_type", _I), ("shortname", _S),
                        ("name", _S), ("fine_thresholds", T.ArrayType(FINE_THRESHOLD, True))),
    "usr": _schema(("id", _L), ("card", _L), ("profile", _I), ("home_ou", _L), ("locale", _S),
                   ("deleted", _B), ("create_date", _TS), ("expire_date", _TS)),
    "card": _schema(("id", _L), ("usr", _L), ("barcode", _S), ("active", _B)),
    "usr_setting": _schema(("id", _L), ("usr", _L), ("name", _S), ("value", _S)),
    "standing_penalty": _schema(("id", _L), ("usr", _L), ("org_unit", _L), ("standing_penalty", _I),
                                ("set_date", _TS), ("stop_date", _TS), ("note", _S)),
    "circulation": _schema(("id", _L), ("usr", _L), ("circ_lib", _L), ("target_copy", _L),
                           ("parent_circ", _L), ("xact_start", _TS), ("due_date", _TS),
                           ("checkin_time", _TS), ("xact_finish", _TS), ("stop_fines", _S),
                           ("renewal_remaining", _I), ("auto_renewal_remaining", _I),
                           ("balance_owed", MONEY), ("renew_checks", T.ArrayType(_B, True))),
    "hold_request": _schema(("id", _L), ("usr", _L), ("requestor", _L), ("pickup_lib", _L),
                            ("request_lib", _L), ("hold_type", _S), ("target", _L),
                            ("current_copy", _L), ("request_time", _TS), ("capture_time", _TS),
                            ("shelf_time", _TS), ("shelf_expire_time", _TS),
                            ("fulfillment_time", _TS), ("cancel_time", _TS), ("thaw_date", _TS),
                            ("expire_time", _TS), ("frozen", _B)),
    "hold_copy_map": _schema(("id", _L), ("hold", _L), ("target_copy", _L),
                             ("permit_checks", T.ArrayType(_B, True))),
    "asset_copy": _schema(("id", _L), ("barcode", _S), ("call_number", _L), ("circ_lib", _L),
                          ("location", _L), ("status", _I), ("deleted", _B)),
    "call_number": _schema(("id", _L), ("record", _L), ("owning_lib", _L), ("label", _S),
                           ("deleted", _B)),
    "bib_record": _schema(("id", _L), ("title", _S), ("marc", _S), ("deleted", _B)),
    "extract_run": _schema(("id", _L), ("feed", _S), ("org_unit_ids", T.ArrayType(_L, True)),
                           ("started", _TS), ("ended", _TS), ("row_count", _L), ("error", _S),
                           ("dry_run", _B)),
}

LIBRARY_TABLES = tuple(TABLE_SCHEMAS)
