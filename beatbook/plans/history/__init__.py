"""Record history jobs: current versions, corrections and case linkage."""
