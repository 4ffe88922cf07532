"""Normalize states and cities, with fallback values so races with an unknown location can still be loaded."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, length, lit, upper, when

from largada.functions.text import null_if_empty, strip

# Fallback code and name for a missing or unknown location.
UNKNOWN_CODE = "NI"
UNKNOWN_NAME = "Não informado"

# Brazil's 26 states and the federal district, by official code.
BRAZILIAN_STATES = {
    "AC": "Acre",
    "AL": "Alagoas",
    "AM": "Amazonas",
    "AP": "Amapá",
    "BA": "Bahia",
    "CE": "Ceará",
    "DF": "Distrito Federal",
    "ES": "Espírito Santo",
    "GO": "Goiás",
    "MA": "Maranhão",
    "MG": "Minas Gerais",
    "MS": "Mato Grosso do Sul",
    "MT": "Mato Grosso",
    "PA": "Pará",
    "PB": "Paraíba",
    "PE": "Pernambuco",
    "PI": "Piauí",
    "PR": "Paraná",
    "RJ": "Rio de Janeiro",
    "RN": "Rio Grande do Norte",
    "RO": "Rondônia",
    "RR": "Roraima",
    "RS": "Rio Grande do Sul",
    "SC": "Santa Catarina",
    "SE": "Sergipe",
    "SP": "São Paulo",
    "TO": "Tocantins",
}


def stored_state_code(code: Column | str) -> Column:
    """Trim and uppercase a state code. Keep any two-character result, known or not; otherwise use ``UNKNOWN_CODE``."""
    cleaned = upper(strip(code))
    return when(length(cleaned) == 2, cleaned).otherwise(UNKNOWN_CODE)


def stored_city_name(name: Column | str) -> Column:
    return coalesce(null_if_empty(strip(name)), lit(UNKNOWN_NAME))
