"""Privacy transforms: masked and pseudonymous views, column and row restriction,
k-anonymity, l-diversity and noisy counts.

These are data transforms, not compliance guarantees.  An unsalted hash of
an id can be linked back by anyone holding the ids, so pass a secret salt;
noisy counts protect nothing if their seed is known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.operators.clean import patient_demographics, project_patients

SSN_MASK = "XXX-XX-"
DEV_LAST_NAME = "Anonymous"
DEV_ADDRESS = "123 Main St"
DEFAULT_DENIED = ("SSN", "DRIVERS", "PASSPORT")


def _mask_ssn(ssn: Column) -> Column:
    return F.when(ssn.isNotNull(), F.concat(F.lit(SSN_MASK), F.substring(ssn, -4, 4)))


def demographics_with_ssn(raw_patients: DataFrame, as_of=None) -> DataFrame:
    """Each raw patient row with its cleaned and demographic values and its SSN, row for row."""
    return patient_demographics(project_patients(raw_patients, extra={"ssn": "SSN"}), as_of, extra=("ssn",))


def masked_patients(demographics_with_ssn: DataFrame) -> DataFrame:
    """Last four SSN characters, names, age and place; licence, passport and address blanked."""
    d = demographics_with_ssn
    return d.select(
        "patient_id", _mask_ssn(F.col("ssn")).alias("ssn_masked"), "first_name", "last_name", "age", "gender",
        "city", "state", F.lit(None).cast("string").alias("drivers_license"),
        F.lit(None).cast("string").alias("passport"), F.lit(None).cast("string").alias("address"))


DEID_BANDS = [(18, "under_18"), (36, "18_35"), (51, "36_50"), (66, "51_65")]  # upper bound exclusive


def deid_band(age: Column) -> Column:
    expr = F.when(age.isNull(), F.lit(None).cast("string"))
    for bound, label in DEID_BANDS:
        expr = expr.when(age < bound, F.lit(label))
    return expr.otherwise(F.lit("over_65"))


def patient_token(patient_id: Column, salt: str | None = None) -> Column:
    """Lower-case hex SHA-256 of the (optionally salted) id; null id gives null."""
    text = patient_id if salt is None else F.concat(F.lit(salt), patient_id)
    return F.when(patient_id.isNotNull(), F.sha2(text, 256))


def deidentified_patients(demographics: DataFrame, salt: str | None = None) -> DataFrame:
    """Hashed token, coarse age band, gender, race, ethnicity, state and birth year."""
    return demographics.select(
        patient_token(F.col("patient_id"), salt).alias("patient_token"),
        deid_band(F.col("age")).alias("age_group"), "gender", "race", "ethnicity", "state",
        F.year("birth_date").alias("birth_year"))


def dev_masked_patients(demographics_with_ssn: DataFrame) -> DataFrame:
    """Pseudonymous copy for development: placeholder names and address, masked SSN, month-cut birth date."""
    d = demographics_with_ssn
    return d.select(
        "patient_id", F.concat(F.lit("Patient_"), F.col("patient_id")).alias("first_name"),
        F.lit(DEV_LAST_NAME).alias("last_name"), _mask_ssn(F.col("ssn")).alias("ssn"),
        F.trunc("birth_date", "month").alias("birth_date"), F.lit(DEV_ADDRESS).alias("address"),
        "age", "gender", "race", "ethnicity", "city", "state")


def restrict_columns(df: DataFrame, denied: tuple[str, ...] = DEFAULT_DENIED) -> DataFrame:
    """Drop the denied columns (names matched ignoring case); values of the rest unchanged."""
    deny = {d.lower() for d in denied}
    return df.select(*[c for c in df.columns if c.lower() not in deny])


def granted_organizations(access: DataFrame, user: str) -> DataFrame:
    return access.where(F.col("user_id") == F.lit(user)).select("organization_id").distinct()


def restrict_rows_by_org(encounters: DataFrame, access: DataFrame, user: str) -> DataFrame:
    """Encounter rows of organizations granted to ``user``; a semi join, so repeated grants add nothing."""
    return encounters.join(granted_organizations(access, user), "organization_id", "left_semi").select(
        *encounters.columns)


def _null_safe_group_sizes(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    return sizes.select(*[F.col(k).alias(f"_q_{k}") for k in keys], name)


def k_anonymize(df: DataFrame, quasi_ids: list[str], k: int = 5) -> DataFrame:
    """Keep only rows whose quasi-identifier combination (nulls equal) occurs at least k times.

    Group sizes come from one aggregation; rows are kept by a null-safe join
    to the groups that pass, so no group is ever gathered in one place.
    """
    sizes = _null_safe_group_sizes(df, quasi_ids, "_qn").where(F.col("_qn") >= k)
    cond = None
    for q in quasi_ids:
        c = df[q].eqNullSafe(sizes[f"_q_{q}"])
        cond = c if cond is None else cond & c
    return df.join(sizes, cond, "left_semi")


def suppressed_count(df: DataFrame, quasi_ids: list[str], k: int = 5) -> DataFrame:
    """Number of rows ``k_anonymize`` removes."""
    sizes = df.groupBy(*quasi_ids).agg(F.count(F.lit(1)).alias("_qn"))
    return sizes.agg(F.coalesce(F.sum(F.when(F.col("_qn") < k, F.col("_qn"))), F.lit(0)).alias("suppressed_rows"))


def l_diversity(df: DataFrame, quasi_ids: list[str], sensitive: str, l: int = 2) -> DataFrame:
    """Rows and distinct sensitive values per quasi-identifier group, flagged diverse when at least l."""
    return df.groupBy(*quasi_ids).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(sensitive).alias("distinct_sensitive")
    ).withColumn("is_diverse", F.col("distinct_sensitive") >= l)


def noisy_counts(df: DataFrame, keys: list[str], epsilon: float = 1.0, seed: int = 0) -> DataFrame:
    """Group counts plus Laplace(0, 1/epsilon) noise, reproducible from ``seed``.

    The noise of a group is the inverse Laplace CDF of a uniform drawn from a
    64-bit hash of (seed, group key), so it is independent across groups and
    the same on every run and partitioning.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    h = F.xxhash64(F.lit(seed), *[F.coalesce(F.col(k).cast("string"), F.lit("\u0000")) for k in keys],
                   *[F.col(k).isNull() for k in keys])
    # uniform in (-0.5, 0.5) from the top 53 bits of the hash
    u = (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(float(2 ** 53)) - F.lit(0.5)
    noise = -F.signum(u) * F.log(F.lit(1.0) - F.lit(2.0) * F.abs(u)) / F.lit(float(epsilon))
    return counts.select(*keys, (F.col("_n") + noise).alias("noisy_count"))
