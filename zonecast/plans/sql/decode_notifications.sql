-- uses: payloads
SELECT * EXCLUDE (channel) FROM payloads WHERE channel = 'bulletin_mail'
