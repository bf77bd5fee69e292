"""gammamap: Spark-native analytics for geotagged radiation readings.

Readings from pocket gamma/neutron detectors carried around a campus are
cleaned, selected by region and period, profiled and sampled, screened for
counts above the background level, averaged into grid heat maps, analysed
with semivariograms, interpolated by universal kriging and inverse distance
weighting, and rasterized.  Every operator is a lazy DataFrame transformation;
nothing is collected to the driver.
"""

__version__ = "0.1.0"
