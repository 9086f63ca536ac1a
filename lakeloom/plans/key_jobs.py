"""Jobs over the customer register ``cadastro``: cleaning and surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions import keys as K
from lakeloom.operators.cleaning import normalize_nulls as clean_nulls
from lakeloom.operators.partitioning import spread
from lakeloom.session import new_shared_path, read_table

KEY_COLUMNS = ["cpf", "nome", "nascimento"]
RENDERED_COLUMNS = ["id_cadastro", "nome", "ativo", "saldo", "nascimento", "atualizado_em"]


def _register(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "cadastro"))


def normalize_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The register with NaN balances turned into nulls."""
    return clean_nulls(_register(spark, data_dir))


def concat_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key input text of every person: six values rendered and joined without separator."""
    reg = _register(spark, data_dir)
    return reg.select("id_cadastro", K.concat_values(K.rendered_columns(reg, RENDERED_COLUMNS)).alias("text"))


def encode_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name bytes in Latin-1, else Windows-1252, with the charset used."""
    enc = K.encode_legacy(F.col("nome"))
    return _register(spark, data_dir).select("id_cadastro", enc.getField("bytes").alias("bytes"),
                                             enc.getField("charset").alias("charset"))


def md5_hex(spark: SparkSession, data_dir: str) -> DataFrame:
    """MD5 of the encoded name bytes."""
    enc = K.encode_legacy(F.col("nome")).getField("bytes")
    return _register(spark, data_dir).select("id_cadastro", K.md5_hex(enc).alias("digest"))


def guid_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """The name digest written as a GUID."""
    enc = K.encode_legacy(F.col("nome")).getField("bytes")
    return _register(spark, data_dir).select("id_cadastro", K.guid_format(K.md5_hex(enc)).alias("guid"))


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key of every person over cpf, nome and nascimento."""
    reg = _register(spark, data_dir)
    return reg.select("id_cadastro", K.surrogate_key(reg, KEY_COLUMNS).alias("sk"))


def surrogate_key_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same key computed in SQL through the registered ``funcao_cria_pk``."""
    K.register_key_function(spark, "funcao_cria_pk")
    _register(spark, data_dir).createOrReplaceTempView("cadastro")
    return spark.sql("SELECT id_cadastro, funcao_cria_pk(cpf, nome, nascimento) AS sk FROM cadastro")


def register_duplicates_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys shared by two or more register rows, with their ids in ascending order."""
    reg = _register(spark, data_dir)
    keyed = reg.select("id_cadastro", K.surrogate_key(reg, KEY_COLUMNS).alias("sk")).where(
        ~F.col("sk").startswith("Error: "))
    groups = keyed.groupBy("sk").agg(F.count(F.lit(1)).alias("rows"),
                                     F.collect_list("id_cadastro").alias("ids"))
    return groups.where(F.col("rows") >= 2).select("sk", F.array_sort("ids").alias("ids"), "rows")


def register_merge(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """The customer dimension: the latest registration of every person, with its key.

    Rows that share a key are one person; the newest one stays whole (ties: the highest id)
    and ``registrations`` counts them. Rows without a key go to ``quarantine_dir`` (default: a
    fresh folder in the shared storage), so both outputs add up to the register.
    """
    quarantine_dir = quarantine_dir or new_shared_path(spark, "register_quarantine")
    reg = read_table(spark, data_dir, "cadastro")
    keyed = reg.select(K.surrogate_key(reg, KEY_COLUMNS).alias("sk"), F.struct(*reg.columns).alias("person"))
    has_key = F.col("sk") != K.ENCODE_ERROR
    keyed.where(~has_key).select("person.*").write.mode("errorifexists").parquet(quarantine_dir)
    return keyed.where(has_key).groupBy("sk").agg(
        F.max_by("person", F.struct("person.atualizado_em", "person.id_cadastro")).alias("person"),
        F.count(F.lit(1)).alias("registrations")).select("sk", "person.*", "registrations")


# --- Reference SQL (DuckDB) -------------------------------------------------------

_CP1252_MAP = ", ".join(f"'{sign}': {ord(byte)}" for sign, byte in zip(K.CP1252_SIGNS, K.CP1252_SIGN_BYTES))

# The encoded bytes of text ``s`` (Latin-1, else Windows-1252, else null) as hex.
ENCODED_HEX_SQL = (
    "CASE WHEN NOT regexp_matches({s}, '[^\\x{{00}}-\\x{{FF}}]') "
    "THEN array_to_string(list_transform(string_split({s}, ''), lambda c: printf('%02x', unicode(c))), '') "
    "WHEN NOT regexp_matches({s}, '[^\\x{{00}}-\\x{{7F}}\\x{{A0}}-\\x{{FF}}" + K.CP1252_SIGNS + "]') "
    "THEN array_to_string(list_transform(string_split({s}, ''), lambda c: printf('%02x', "
    "coalesce(MAP {{" + _CP1252_MAP + "}}[c], unicode(c)))), '') END")


def guid_sql(hexdigest: str) -> str:
    """DuckDB text of the GUID layout of a hex digest expression."""
    h = f"upper({hexdigest})"
    return (f"substr({h},7,2)||substr({h},5,2)||substr({h},3,2)||substr({h},1,2)||'-'||"
            f"substr({h},11,2)||substr({h},9,2)||'-'||substr({h},15,2)||substr({h},13,2)||'-'||"
            f"substr({h},17,4)||'-'||substr({h},21,12)")


_NOME_HEX = ENCODED_HEX_SQL.format(s="nome")
_NOME_MD5 = f"md5(unhex({_NOME_HEX}))"

ENCODE_LEGACY_SQL = f"""
SELECT id_cadastro, unhex({_NOME_HEX}) AS bytes,
       CASE WHEN NOT regexp_matches(nome, '[^\\x{{00}}-\\x{{FF}}]') THEN 'latin1'
            WHEN ({_NOME_HEX}) IS NOT NULL THEN 'windows-1252' END AS charset
FROM cadastro"""

MD5_HEX_SQL = f"SELECT id_cadastro, CASE WHEN ({_NOME_HEX}) IS NOT NULL THEN {_NOME_MD5} END AS digest FROM cadastro"

GUID_FORMAT_SQL = (f"SELECT id_cadastro, CASE WHEN ({_NOME_HEX}) IS NOT NULL THEN {guid_sql(_NOME_MD5)} END AS guid "
                   "FROM cadastro")

_KEY_TEXT = ("coalesce(cpf, 'None') || coalesce(nome, 'None') || "
             "coalesce(strftime(nascimento, '%Y-%m-%d'), 'None')")
_KEY_HEX = ENCODED_HEX_SQL.format(s="t")

SURROGATE_KEY_SQL = f"""
SELECT id_cadastro, CASE WHEN ({_KEY_HEX}) IS NULL THEN '{K.ENCODE_ERROR}'
                         ELSE {guid_sql(f"md5(unhex({_KEY_HEX}))")} END AS sk
FROM (SELECT id_cadastro, {_KEY_TEXT} AS t FROM cadastro)"""

REGISTER_DUPLICATES_BY_KEY_SQL = f"""
SELECT sk, list(id_cadastro ORDER BY id_cadastro) AS ids, count(*) AS rows
FROM ({SURROGATE_KEY_SQL}) WHERE NOT starts_with(sk, 'Error: ') GROUP BY sk HAVING count(*) >= 2"""

# Values rendered as Python prints them; doubles use DuckDB's shortest round-trip text.
CONCAT_VALUES_SQL = """
SELECT id_cadastro,
  CAST(id_cadastro AS VARCHAR) || coalesce(nome, 'None')
  || CASE WHEN ativo IS NULL THEN 'None' WHEN ativo THEN 'True' ELSE 'False' END
  || CASE WHEN saldo IS NULL THEN 'None' WHEN isnan(saldo) THEN 'nan' WHEN saldo = 'inf'::DOUBLE THEN 'inf'
          WHEN saldo = '-inf'::DOUBLE THEN '-inf' ELSE CAST(saldo AS VARCHAR) END
  || coalesce(strftime(nascimento, '%Y-%m-%d'), 'None')
  || CASE WHEN atualizado_em IS NULL THEN 'None'
          ELSE strftime(atualizado_em, '%Y-%m-%d %H:%M:%S')
               || CASE WHEN epoch_us(atualizado_em) % 1000000 <> 0
                       THEN '.' || lpad(CAST(epoch_us(atualizado_em) % 1000000 AS VARCHAR), 6, '0') ELSE '' END END
  AS text
FROM cadastro"""

NORMALIZE_NULLS_SQL = """
SELECT id_cadastro, cpf, nome, cidade, uf, ativo, CASE WHEN isnan(saldo) THEN NULL ELSE saldo END AS saldo,
       limite, nascimento, atualizado_em
FROM cadastro"""
