"""Personal data: person hashes, pseudonymisation and column encryption."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.scalars import person_hash


def with_person_hash(df: DataFrame, doc_type: str = "doc_type", doc_number: str = "doc_number",
                     name: str = "person_hash") -> DataFrame:
    """Add the unified person id computed from the identity document."""
    return df.withColumn(name, person_hash(doc_type, doc_number))


def pseudonymize(profiles: DataFrame, identity: DataFrame, keep: Sequence[Column | str],
                 hash_col: str = "person_hash") -> DataFrame:
    """Replace people's identifiers by their party keys.

    Each profile row is joined through its document hash to the identity rows whose
    ``id`` equals it; unmatched rows are dropped and only ``keep`` columns (plus the
    identity's party key and company) leave the function, so document numbers,
    names and contact data never do.
    """
    p = with_person_hash(profiles, name=hash_col).filter(F.col(hash_col).isNotNull())
    ident = identity.select(F.col("id").alias(hash_col), "party_id", "itc_company_id")
    joined = p.join(ident, hash_col, "inner")
    return joined.select("party_id", "itc_company_id", *keep)


def encrypt_columns(df: DataFrame, value: str, kind: str, keys: Mapping[str, bytes], aad: str,
                    out: str = "ciphertext") -> DataFrame:
    """AES-256-GCM per row with the key of the row's ``kind`` and ``aad`` as associated data.

    A row whose kind has no key gets NULL. An empty IV makes Spark draw a fresh one
    per value, so equal values give different ciphertexts; the associated data binds
    a ciphertext to its owner, so it cannot be moved to another person's row and
    still decrypt.
    """
    cipher = F.aes_encrypt(F.col(value).cast("binary"), F.col("__key"), F.lit("GCM"), F.lit("DEFAULT"),
                           F.lit("").cast("binary"), F.col(aad).cast("binary"))
    return _with_key(df, kind, keys).withColumn(out, cipher).drop("__key")


def decrypt_columns(df: DataFrame, cipher: str, kind: str, keys: Mapping[str, bytes], aad: str,
                    out: str = "plaintext") -> DataFrame:
    """Inverse of ``encrypt_columns``; a wrong key or associated data gives NULL, not an error."""
    plain = F.try_aes_decrypt(F.col(cipher), F.col("__key"), F.lit("GCM"), F.lit("DEFAULT"), F.col(aad).cast("binary"))
    return _with_key(df, kind, keys).withColumn(out, plain.cast("string")).drop("__key")


def _with_key(df: DataFrame, kind: str, keys: Mapping[str, bytes]) -> DataFrame:
    """Each row's key as ``__key``, joined as data: literals would show in plans and event logs."""
    if any(len(key) != 32 for key in keys.values()):
        raise ValueError("AES-256 keys are 32 bytes")
    table = df.sparkSession.createDataFrame([(k, bytearray(v)) for k, v in keys.items()], "__kind string, __key binary")
    return df.join(F.broadcast(table), F.col(kind) == F.col("__kind"), "left").drop("__kind")
