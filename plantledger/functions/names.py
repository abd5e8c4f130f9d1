"""Safe column identifiers for concept codes that contain spaces, dots and accents."""

from __future__ import annotations

import re
import unicodedata

_NON_ALNUM = re.compile(r"[^a-z0-9]+")


def concept_column(concept: str) -> str:
    """Lower-case code, accents dropped (Ñ -> n, í -> i), other runs of characters -> '_'.

    ``'M. Diario'`` becomes ``m_diario`` and ``'CANON_HID_CATALUÑA'`` becomes
    ``canon_hid_cataluna``.
    """
    plain = unicodedata.normalize("NFKD", concept)
    plain = "".join(ch for ch in plain if not unicodedata.combining(ch)).lower()
    return _NON_ALNUM.sub("_", plain).strip("_")
