"""sRGB to CIELAB conversion as SQL expressions.

The expressions are SQL text so that the same conversion runs as a DataFrame
projection and as a ``SQLTransformer`` stage inside a fitted model.
"""

from __future__ import annotations

# sRGB (D65) to CIE XYZ matrix, rows X, Y, Z, applied to linear r, g, b.
RGB_TO_XYZ = (
    (0.4124, 0.3576, 0.1805),
    (0.2126, 0.7152, 0.0722),
    (0.0193, 0.1192, 0.9505),
)

# D65 reference white Xn, Yn, Zn.
WHITE_POINT = (0.95047, 1.0, 1.08883)


def lab_expressions(red: str = "R", green: str = "G", blue: str = "B", double: str = "D") -> dict[str, str]:
    """SQL expressions for ``labL``, ``labA`` and ``labB`` of 0-255 channel columns.

    ``double`` is the suffix that makes a numeric literal a double (``D`` in
    Spark SQL; empty for engines that read decimals as doubles).
    """

    def num(value: float) -> str:
        return f"{value!r}{double}"

    def linear(channel: str) -> str:
        c = f"(CAST({channel} AS DOUBLE) / {num(255.0)})"
        curve = f"pow(({c} + {num(0.055)}) / {num(1.055)}, {num(2.4)})"
        return f"(CASE WHEN {c} <= {num(0.04045)} THEN {c} / {num(12.92)} ELSE {curve} END)"

    def f(t: str) -> str:
        # CIE epsilon = 216/24389 and kappa = 24389/27.
        epsilon = f"({num(216.0)} / {num(24389.0)})"
        kappa = f"({num(24389.0)} / {num(27.0)})"
        return f"(CASE WHEN {t} > {epsilon} THEN cbrt({t}) ELSE ({kappa} * {t} + {num(16.0)}) / {num(116.0)} END)"

    rgb = [linear(red), linear(green), linear(blue)]
    xyz = [" + ".join(f"{num(w)} * {v}" for w, v in zip(row, rgb)) for row in RGB_TO_XYZ]
    fx, fy, fz = (f(f"(({axis}) / {num(white)})") for axis, white in zip(xyz, WHITE_POINT))
    return {
        "labL": f"{num(116.0)} * {fy} - {num(16.0)}",
        "labA": f"{num(500.0)} * ({fx} - {fy})",
        "labB": f"{num(200.0)} * ({fy} - {fz})",
    }


def lab_statement(red: str = "R", green: str = "G", blue: str = "B") -> str:
    """``SQLTransformer`` statement that appends the three CIELAB columns."""
    columns = ", ".join(f"{expr} AS {name}" for name, expr in lab_expressions(red, green, blue).items())
    return f"SELECT *, {columns} FROM __THIS__"
