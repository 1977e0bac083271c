"""Pipeline settings. The defaults suit two-channel isotope labelling."""

from dataclasses import dataclass


@dataclass(frozen=True)
class HitRules:
    """Rules for filtering search hits and pairing heavy hits with light hits.

    Mass errors must be strictly within their limit. A hit is heavy if its modification contains
    ``heavy_marker``. Two hits can pair if their match types are equal or both in ``equivalent_match_types``.
    """

    precursor_ppm_limit: float = 10.0
    product_ppm_limit: float = 20.0
    heavy_marker: str = "SILAC"
    equivalent_match_types: tuple[str, ...] = ("PepFrag1", "PepFrag2")

    def __post_init__(self) -> None:
        if not (self.precursor_ppm_limit > 0 and self.product_ppm_limit > 0):
            raise ValueError("mass error limits must be positive")
        if not self.heavy_marker:
            raise ValueError("heavy_marker must not be empty")


@dataclass(frozen=True)
class FenceRule:
    """Thresholds for removing outliers from a group of values with IQR (Tukey) fences.

    In a group of at least ``min_obs`` values, the non-negative ones at most ``iqr_factor``
    interquartile ranges outside the quartiles are kept. In a group of exactly two, both are kept if
    their coefficient of variation is at most ``pair_max_cv``. Protein reports exclude groups that had
    fewer than ``min_report_obs`` values before filtering.
    """

    iqr_factor: float = 0.2
    min_obs: int = 3
    pair_max_cv: float = 0.2
    min_report_obs: int = 2

    def __post_init__(self) -> None:
        if not self.iqr_factor >= 0:
            raise ValueError("iqr_factor must not be negative")
        if self.min_obs < 1 or self.min_report_obs < 1:
            raise ValueError("minimum counts must be at least 1")


@dataclass(frozen=True)
class ExportNaming:
    """Naming convention for export files: ``prefix + sample_pattern + suffix``, matched in full.

    The prefix and suffixes are literal strings. ``sample_pattern`` is a regular expression whose first
    group captures the sample and whose optional second group captures the injection number.
    """

    prefix: str = ""
    sample_pattern: str = r"(.+)_replicate([0-9]+)"
    peptide_suffix: str = "_IA_final_peptide.csv"
    fragment_suffix: str = "_IA_final_fragment.csv"
    expected_replicates: int = 3

    def __post_init__(self) -> None:
        if self.peptide_suffix == self.fragment_suffix:
            raise ValueError("peptide and fragment exports need different suffixes")

    @property
    def suffixes(self) -> tuple[str, str]:
        return self.peptide_suffix, self.fragment_suffix
