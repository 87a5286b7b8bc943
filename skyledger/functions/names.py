"""Name normalisation for matching variants of the same name."""

from skyledger.functions.expressions import SqlExpr


def normalise_name(name: SqlExpr) -> SqlExpr:
    """Trim a name, normalise it to Unicode NFC and lowercase it.

    Spark has no Unicode normalisation function, but calling its bundled ICU library avoids a Python UDF.
    """
    return f"lower(java_method('com.ibm.icu.text.Normalizer', 'compose', trim({name}), false))"
