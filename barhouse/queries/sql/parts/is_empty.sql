(
    isnan(open) IS NOT FALSE AND isnan(high) IS NOT FALSE AND isnan(low) IS NOT FALSE
    AND isnan(close) IS NOT FALSE AND isnan(volume) IS NOT FALSE
)
