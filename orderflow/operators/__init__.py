"""Report and analysis operators: DataFrame in, DataFrame out, batch or stream."""
